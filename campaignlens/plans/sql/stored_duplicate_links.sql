SELECT lower(trim(link)) AS link_key, CAST(count(*) AS BIGINT) AS n_rows, min(id) AS first_id,
       list_sort(list(id)) AS ids
FROM inputan_link
WHERE link IS NOT NULL
GROUP BY lower(trim(link))
HAVING count(*) >= 2
