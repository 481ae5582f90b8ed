-- Groups started since 2024-01-01 and not expired at the run instant, with the number of their
-- membership rows that belong to counted (non-tester) accounts. Parameters: :run_date and
-- :as_of_micros (the run instant in microseconds since the epoch). Expiry dates are taken in the
-- session time zone.
WITH counted AS (
  SELECT group_id, count(*) AS count_students
  FROM community_group_users
  WHERE user_id IN (SELECT id FROM users WHERE is_tester <> 1)
  GROUP BY group_id
)
SELECT group_id, name, type, vip_level, vip_session, shift_type, shift_time, start_date,
       to_date(expired_at) AS expired_date, count_students
FROM counted
JOIN community_groups ON id = group_id
WHERE expired_at >= timestamp_micros(:as_of_micros)
  AND start_date >= DATE '2024-01-01' AND start_date <= :run_date
