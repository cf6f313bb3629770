WITH flagged AS (
  SELECT *,
         CASE WHEN lag(b_end) OVER w IS NULL
                OR timestampdiff(MICROSECOND, lag(b_end) OVER w, b_start) > 1800000000
              THEN 1 ELSE 0 END AS starts
  FROM touch_buckets
  WINDOW w AS (PARTITION BY anonymous_id ORDER BY bucket)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY anonymous_id ORDER BY bucket
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM flagged
)
SELECT anonymous_id, session_no, min(b_start) AS session_start, max(b_end) AS session_end,
       min(b_customer) AS customer_id
FROM numbered
GROUP BY anonymous_id, session_no
