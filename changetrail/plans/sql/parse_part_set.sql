-- uses: parse_part_lists
SELECT list_id, unnest(parts) AS part_number FROM parse_part_lists
