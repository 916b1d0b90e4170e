SELECT row_number() OVER (ORDER BY branch_id) - 1 AS id, branch_id, branch, city
FROM nds_branch LEFT JOIN nds_city USING (city_id)
