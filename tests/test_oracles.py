"""Every query with oracle SQL matches DuckDB over the same tables, on clean and odd data."""

from __future__ import annotations

import pytest

from rollbook.plans import absence, calls, care, care_gaps, history, quality, rolls
from tests.conftest import duck_rows, folder, rows

CASES = [
    ("active_groups", care.active_groups, care.ACTIVE_GROUPS_SQL),
    ("session_counts", care.session_counts, care.SESSION_COUNTS_SQL),
    ("care_report", care.care_report, care.CARE_REPORT_SQL),
    ("group_headcounts", care.group_headcounts, care.GROUP_HEADCOUNTS_SQL),
    ("groups_without_sessions", care.groups_without_sessions, care.GROUPS_WITHOUT_SESSIONS_SQL),
    ("care_stage_counts", care.care_stage_counts, care.CARE_STAGE_COUNTS_SQL),
    ("care_stage_entries", care.care_stage_entries, care.CARE_STAGE_ENTRIES_SQL),
    ("upcoming_care_milestones", care.upcoming_care_milestones, care.UPCOMING_CARE_MILESTONES_SQL),
    ("report_preview", care.report_preview, care.REPORT_PREVIEW_SQL),
    ("milestone_all_groups", care.milestone_all_groups, care.MILESTONE_ALL_GROUPS_SQL),
    ("care_worklist", care.care_worklist, care.CARE_WORKLIST_SQL),
    ("active_group_members", care.active_group_members, care.ACTIVE_GROUP_MEMBERS_SQL),
    ("groups_meeting_on_day", care.groups_meeting_on_day, care.GROUPS_MEETING_ON_DAY_SQL),
    ("absence_streaks_today", absence.absence_streaks_today, absence.ABSENCE_STREAKS_TODAY_SQL),
    ("absence_streaks_yesterday", absence.absence_streaks_yesterday,
     absence.ABSENCE_STREAKS_YESTERDAY_SQL),
    ("absence_report", absence.absence_report, absence.ABSENCE_REPORT_SQL),
    ("absence_report_all", absence.absence_report_all, absence.ABSENCE_REPORT_ALL_SQL),
    ("trailing_absence_run", absence.trailing_absence_run, absence.TRAILING_ABSENCE_RUN_SQL),
    ("running_presence_count", absence.running_presence_count, absence.RUNNING_PRESENCE_COUNT_SQL),
    ("students_marked_on_day", absence.students_marked_on_day, absence.STUDENTS_MARKED_ON_DAY_SQL),
    ("streak_length_distribution", absence.streak_length_distribution,
     absence.STREAK_LENGTH_DISTRIBUTION_SQL),
    ("multi_group_absentees", absence.multi_group_absentees, absence.MULTI_GROUP_ABSENTEES_SQL),
    ("tester_streaks", absence.tester_streaks, absence.TESTER_STREAKS_SQL),
    ("inactive_group_streaks", absence.inactive_group_streaks, absence.INACTIVE_GROUP_STREAKS_SQL),
    ("new_absence_cases", absence.new_absence_cases, absence.NEW_ABSENCE_CASES_SQL),
    ("closed_absence_cases", absence.closed_absence_cases, absence.CLOSED_ABSENCE_CASES_SQL),
    ("group_absence_share", absence.group_absence_share, absence.GROUP_ABSENCE_SHARE_SQL),
    ("orphan_attendance_records", quality.orphan_attendance_records,
     quality.ORPHAN_ATTENDANCE_RECORDS_SQL),
    ("invalid_session_groups", quality.invalid_session_groups, quality.INVALID_SESSION_GROUPS_SQL),
    ("duplicate_attendance_records", quality.duplicate_attendance_records,
     quality.DUPLICATE_ATTENDANCE_RECORDS_SQL),
    ("out_of_order_marks", quality.out_of_order_marks, quality.OUT_OF_ORDER_MARKS_SQL),
    ("membership_quality", quality.membership_quality, quality.MEMBERSHIP_QUALITY_SQL),
    ("attendance_daily_summary", quality.attendance_daily_summary,
     quality.ATTENDANCE_DAILY_SUMMARY_SQL),
    ("student_absence_rates", quality.student_absence_rates, quality.STUDENT_ABSENCE_RATES_SQL),
    ("group_attendance_rates", quality.group_attendance_rates, quality.GROUP_ATTENDANCE_RATES_SQL),
    ("absence_call_sheet", calls.absence_call_sheet, calls.ABSENCE_CALL_SHEET_SQL),
    ("return_rates_by_missed_classes", calls.return_rates_by_missed_classes, calls.RETURN_RATES_SQL),
    ("incomplete_class_rolls", rolls.incomplete_class_rolls, rolls.INCOMPLETE_CLASS_ROLLS_SQL),
    ("attendance_by_session_number", rolls.attendance_by_session_number, rolls.ATTENDANCE_BY_SESSION_NUMBER_SQL),
    ("unreported_running_groups", care_gaps.unreported_running_groups, care_gaps.UNREPORTED_RUNNING_GROUPS_SQL),
    ("chronic_absentees_from_log", history.chronic_absentees_from_log,
     history.CHRONIC_ABSENTEES_FROM_LOG_SQL),
    ("log_rerun_duplicates", history.log_rerun_duplicates, history.LOG_RERUN_DUPLICATES_SQL),
]


def _close(a: list[tuple], b: list[tuple]) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > 1e-9:
                    return False
            elif u != v:
                return False
    return True


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, data, name, job, sql):
    root = folder(data)
    got, expected = rows(job(spark, root)), duck_rows(root, sql)
    assert _close(got, expected), f"{name} on {data}: {len(got)} rows vs {len(expected)}"


def test_reports_are_not_trivially_empty(spark):
    root = folder("sf0.01")
    assert absence.absence_streaks_today(spark, root).count() > 0
    assert care.care_report(spark, root).where("care_stage > 0").count() > 0
