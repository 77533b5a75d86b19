-- Accounts with a busier one that is spelled almost the same.
WITH accounts AS (SELECT lower(username) AS name, count(*) AS posts FROM monitoring_link WHERE username IS NOT NULL GROUP BY 1)
SELECT a.name AS account, a.posts, b.name AS similar_account, b.posts AS similar_posts
FROM accounts a JOIN accounts b ON b.posts > a.posts AND abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 1
QUALIFY row_number() OVER (PARTITION BY a.name ORDER BY b.posts DESC, b.name) = 1
