WITH names AS (SELECT DISTINCT list_name, upper(trim(nama_value)) AS name FROM parameter)
SELECT u.userid, u.username,
       coalesce(k.name, u.kota) AS kota, coalesce(p.name, u.provinsi) AS provinsi,
       coalesce(c.name, u.kecamatan) AS kecamatan, coalesce(d.name, u.desa) AS desa,
       list_filter([CASE WHEN k.name IS NULL AND u.kota IS NOT NULL THEN 'kota' END,
                    CASE WHEN p.name IS NULL AND u.provinsi IS NOT NULL THEN 'provinsi' END,
                    CASE WHEN c.name IS NULL AND u.kecamatan IS NOT NULL THEN 'kecamatan' END,
                    CASE WHEN d.name IS NULL AND u.desa IS NOT NULL THEN 'desa' END], lambda x: x IS NOT NULL) AS unmatched
FROM app_user u
LEFT JOIN names k ON k.list_name = 'kota' AND k.name = upper(trim(u.kota))
LEFT JOIN names p ON p.list_name = 'provinsi' AND p.name = upper(trim(u.provinsi))
LEFT JOIN names c ON c.list_name = 'kecamatan' AND c.name = upper(trim(u.kecamatan))
LEFT JOIN names d ON d.list_name = 'desa' AND d.name = upper(trim(u.desa))
