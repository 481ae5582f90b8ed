-- Current absence streaks of three or more marks, anchored on the run day.
-- Parameters: :run_date (the anchor day) and :lookback_start (31 days earlier).
WITH marks AS (
  SELECT a.id, a.student_id, a.status, s.group_id, s.date_attendance
  FROM course_time_students_tbl a
  JOIN course_times_tbl s ON s.id = a.course_time_id
  WHERE s.date_attendance BETWEEN :lookback_start AND :run_date
),
kept AS (
  SELECT m.* FROM marks m
  WHERE m.group_id IN (SELECT group_id FROM course_times_tbl
                       WHERE group_id IS NOT NULL AND date_attendance = :run_date)
    AND m.student_id IN (SELECT student_id FROM marks WHERE date_attendance = :run_date)
),
last_presence AS (
  SELECT group_id, student_id, max(CASE WHEN status = 1 THEN id END) AS last_present_id
  FROM kept GROUP BY group_id, student_id
)
SELECT max(k.date_attendance) AS date_attendance, k.group_id, k.student_id,
       count(*) AS continuous_missing_count
FROM kept k JOIN last_presence p ON p.group_id = k.group_id AND p.student_id = k.student_id
WHERE p.last_present_id IS NULL OR k.id > p.last_present_id
GROUP BY k.group_id, k.student_id
HAVING count(*) >= 3
