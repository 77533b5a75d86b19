-- Monthly totals of measured posts for the whole country and each province, city, district and village.
WITH places AS (
    SELECT userid, upper(trim(provinsi)) AS provinsi, upper(trim(kota)) AS kota, upper(trim(kecamatan)) AS kecamatan,
           upper(trim(desa)) AS desa FROM app_user
), rows AS (
    SELECT date_trunc('month', tgl_input)::DATE AS month, m.*, p.* FROM monitoring_link m LEFT JOIN places p ON p.userid = m.user_input
    WHERE tgl_input IS NOT NULL
)
SELECT month, CASE GROUPING(provinsi, kota, kecamatan, desa) WHEN 15 THEN 0 WHEN 7 THEN 1 WHEN 3 THEN 2 WHEN 1 THEN 3 ELSE 4 END AS level,
       provinsi, kota, kecamatan, desa, count(link) AS total_konten,
       coalesce(sum(CAST(view AS BIGINT)), 0)::BIGINT AS total_view, coalesce(sum(CAST(liked AS BIGINT)), 0)::BIGINT AS total_liked,
       coalesce(sum(CAST(comment AS BIGINT)), 0)::BIGINT AS total_comment, coalesce(sum(CAST(share AS BIGINT)), 0)::BIGINT AS total_share,
       coalesce(sum(CAST(saved AS BIGINT)), 0)::BIGINT AS total_saved,
       coalesce(sum(CAST(engagement AS DECIMAL(38, 10)))::DOUBLE / nullif(count(engagement), 0), 0) AS engagement
FROM rows
GROUP BY GROUPING SETS ((month), (month, provinsi), (month, provinsi, kota), (month, provinsi, kota, kecamatan),
                        (month, provinsi, kota, kecamatan, desa))
