-- Events cut into 30-minute buckets per visitor: no gap inside a bucket can
-- exceed 30 minutes, so sessions can only start at a bucket's first event.
-- Aggregating per (visitor, bucket) first keeps a very busy visitor spread
-- over many tasks.
SELECT anonymous_id,
       floor(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', event_time) / 1800000000) AS bucket,
       min(event_time) AS b_start,
       max(event_time) AS b_end,
       min(customer_id) AS b_customer
FROM touches
GROUP BY 1, 2
