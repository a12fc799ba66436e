SELECT DISTINCT * FROM snapshot_lines SEMI JOIN snapshot_files USING (snapshot_id)
