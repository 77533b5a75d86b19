WITH last AS (
    SELECT DISTINCT * FROM profile_batch QUALIFY seq = max(seq) OVER (PARTITION BY userid)
)
SELECT u.* REPLACE (
    CASE WHEN r.seq IS NULL THEN u.username ELSE r.username END AS username,
    CASE WHEN r.seq IS NULL THEN u.no_hp ELSE r.no_hp END AS no_hp,
    CASE WHEN r.seq IS NULL THEN u.tanggal_lahir ELSE r.tanggal_lahir END AS tanggal_lahir,
    CASE WHEN r.seq IS NULL THEN u.kd_cabang ELSE r.kd_cabang END AS kd_cabang,
    CASE WHEN r.seq IS NULL THEN u.jenis_kelamin ELSE r.jenis_kelamin END AS jenis_kelamin,
    CASE WHEN r.seq IS NULL THEN u.alamat ELSE r.alamat END AS alamat,
    CASE WHEN r.seq IS NULL THEN u.kecamatan ELSE r.kecamatan END AS kecamatan,
    CASE WHEN r.seq IS NULL THEN u.desa ELSE r.desa END AS desa,
    CASE WHEN r.seq IS NULL THEN u.file ELSE r.file END AS file,
    CASE WHEN r.seq IS NULL THEN u.provinsi ELSE r.provinsi END AS provinsi,
    CASE WHEN r.seq IS NULL THEN u.kota ELSE r.kota END AS kota,
    CASE WHEN r.seq IS NULL THEN u.upduser ELSE r.userid END AS upduser,
    CASE WHEN r.seq IS NULL THEN u.upddate ELSE r.received_at END AS upddate
)
FROM app_user u LEFT JOIN last r ON r.userid = u.userid
