-- Where each creator lived on the day of a submission, and where they live after all profile updates.
WITH moves AS (SELECT DISTINCT userid, seq, CAST(received_at AS DATE) AS day, upper(trim(kota)) AS kota FROM profile_batch),
homes AS (SELECT userid, min(upper(trim(kota))) AS kota FROM app_user GROUP BY userid),
last_moves AS (SELECT userid, max_by(struct_pack(kota := kota), seq) AS latest FROM moves GROUP BY userid),
then_moves AS (
    SELECT s.id, max_by(struct_pack(kota := m.kota), m.seq) AS latest
    FROM inputan_link s JOIN moves m ON m.userid = s.user_input AND m.day <= s.tgl_input GROUP BY s.id
), cities AS (
    SELECT s.id, s.user_input, s.tgl_input,
           CASE WHEN h.userid IS NOT NULL AND s.tgl_input IS NOT NULL
                THEN CASE WHEN t.id IS NOT NULL THEN t.latest.kota ELSE h.kota END END AS city_then,
           CASE WHEN h.userid IS NOT NULL THEN CASE WHEN l.userid IS NOT NULL THEN l.latest.kota ELSE h.kota END END AS city_now
    FROM inputan_link s LEFT JOIN homes h ON h.userid = s.user_input
    LEFT JOIN last_moves l ON l.userid = s.user_input LEFT JOIN then_moves t ON t.id = s.id
)
SELECT *, CASE WHEN tgl_input IS NOT NULL THEN city_then IS DISTINCT FROM city_now END AS moved FROM cities
