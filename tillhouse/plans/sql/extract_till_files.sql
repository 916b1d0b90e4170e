-- uses: typed_lines
SELECT * EXCLUDE (file_id) FROM typed_lines
