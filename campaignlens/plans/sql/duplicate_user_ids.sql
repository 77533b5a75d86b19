SELECT userid, CAST(count(*) AS BIGINT) AS n_rows,
       coalesce(list_sort(list(DISTINCT kota) FILTER (WHERE kota IS NOT NULL)), []::VARCHAR[]) AS kotas
FROM app_user
GROUP BY userid
HAVING count(*) >= 2
