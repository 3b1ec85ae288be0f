-- Pairs of accounts by the posts that both reshared at most ten minutes apart.
WITH acts AS (
  SELECT DISTINCT retweeted_status.id_str AS post_id, s."user".id_str AS account,
         epoch(try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y')) AS at
  FROM statuses s
)
SELECT a.account AS account_a, b.account AS account_b, count(DISTINCT a.post_id) AS posts
FROM acts a JOIN acts b ON a.post_id = b.post_id AND a.account < b.account AND abs(a.at - b.at) <= 600
GROUP BY ALL
