-- The comparisons of directly neighbouring snapshots.
-- uses: compared_states
SELECT * FROM compared_states WHERE NOT is_monthly
