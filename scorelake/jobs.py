"""Runnable jobs: each reads the source tables under ``root`` and returns one DataFrame.

``root`` is a folder holding the source tables as ``<name>.parquet`` (``competitions``,
``site_pages``, ``drive_files``, ``export_lines``, ``workbook_files``). Jobs that store
results write them under a fresh folder of the session's shared work root
(``spark.checkpoint.dir``) and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelake.operators.relational import dedupe_keep_first
from scorelake.plans import date_formats, training_table
from scorelake.plans import football as FB
from scorelake.plans import football_reports as FR
from scorelake.plans import hockey as HK
from scorelake.plans import league_loads as LL
from scorelake.plans import measurements as MS
from scorelake.plans import season_loads as SL
from scorelake.plans import youth as Y
from scorelake.plans import youth_reports as YR
from scorelake.session import new_run_dir, ship_package
from scorelake.sinks import loads as L
from scorelake.sources import delimited, html, workbook
from scorelake.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, root, name)


def _football(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, root, "competitions"), _t(spark, root, "site_pages")


def _drive(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, root, "drive_files"), _t(spark, root, "export_lines")


# ---- sources ------------------------------------------------------------------------------
def html_table_scan(spark: SparkSession, root: str) -> DataFrame:
    return html.html_table_scan(html.successful_pages(_t(spark, root, "site_pages")))


def html_link_scan(spark: SparkSession, root: str) -> DataFrame:
    return html.html_link_scan(html.successful_pages(_t(spark, root, "site_pages")))


def csv_sniff_scan(spark: SparkSession, root: str) -> DataFrame:
    return delimited.csv_sniff_scan(_t(spark, root, "export_lines"))


def workbook_scan(spark: SparkSession, root: str) -> DataFrame:
    return workbook.workbook_scan(_t(spark, root, "workbook_files"))


def latest_file_versions(spark: SparkSession, root: str) -> DataFrame:
    return Y.latest_file_versions(_t(spark, root, "drive_files"))


# ---- football datasets ------------------------------------------------------------------
def latest_season(spark: SparkSession, root: str) -> DataFrame:
    return FB.latest_season(*_football(spark, root))


def fixtures(spark: SparkSession, root: str) -> DataFrame:
    return FB.fixtures(*_football(spark, root))


def teams(spark: SparkSession, root: str) -> DataFrame:
    return FB.teams(*_football(spark, root))


def team_scores(spark: SparkSession, root: str) -> DataFrame:
    return FB.team_scores(*_football(spark, root))


def keeper_match_stats(spark: SparkSession, root: str) -> DataFrame:
    return FB.keeper_match_stats(*_football(spark, root))


def shots(spark: SparkSession, root: str) -> DataFrame:
    return FB.shots(*_football(spark, root))


def match_detail_backlog(spark: SparkSession, root: str) -> DataFrame:
    return FB.match_detail_backlog(*_football(spark, root))


def match_page_fetch_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing match pages of newly taken on competitions, whose crawl has gaps."""
    return FB.match_page_fetch_gaps(*_backfill(spark, root))


def _backfill(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Newly taken on competitions and the pages fetched for them so far."""
    return _t(spark, root, "backfill_competitions"), _t(spark, root, "backfill_pages")


# ---- football loads ---------------------------------------------------------------------
def fixtures_append_load(spark: SparkSession, root: str) -> DataFrame:
    return LL.fixtures_append_load(spark, *_football(spark, root), new_run_dir(spark, "fixtures_append"))


def load_run_report(spark: SparkSession, root: str) -> DataFrame:
    return LL.load_run_report(spark, *_football(spark, root))


def cup_slice_replace(spark: SparkSession, root: str) -> DataFrame:
    return LL.cup_slice_replace(spark, *_football(spark, root), new_run_dir(spark, "fixtures_slices"))


def fixture_archive_csv(spark: SparkSession, root: str) -> DataFrame:
    return LL.fixture_archive_csv(spark, *_football(spark, root), new_run_dir(spark, "fixture_archive"))


def league_load(spark: SparkSession, root: str) -> DataFrame:
    return LL.league_load(spark, *_football(spark, root), new_run_dir(spark, "league"))


def league_load_rerun(spark: SparkSession, root: str) -> DataFrame:
    return LL.league_load_rerun(spark, *_backfill(spark, root), new_run_dir(spark, "league_rerun"))


def league_scores_load(spark: SparkSession, root: str) -> DataFrame:
    return LL.league_scores_load(spark, *_backfill(spark, root), new_run_dir(spark, "league_scores"))


def season_load_replay(spark: SparkSession, root: str) -> DataFrame:
    return SL.season_load(spark, *_backfill(spark, root), new_run_dir(spark, "season"))


def stored_fixture_corrections(spark: SparkSession, root: str) -> DataFrame:
    return LL.stored_fixture_corrections(*_backfill(spark, root))


# ---- football reports -------------------------------------------------------------------
def _fixtures_int(spark: SparkSession, root: str) -> DataFrame:
    return FB.fixtures_internal(*_football(spark, root))


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return FB.scores_from_fixtures(_fixtures_int(spark, root))


def _keepers(spark: SparkSession, root: str) -> DataFrame:
    return FB.match_details(*_football(spark, root))[0]


def _shots(spark: SparkSession, root: str) -> DataFrame:
    return FB.match_details(*_football(spark, root))[1]


def penalty_shootouts(spark: SparkSession, root: str) -> DataFrame:
    return FR.penalty_shootouts(_fixtures_int(spark, root))


def league_standings(spark: SparkSession, root: str) -> DataFrame:
    return FR.league_standings(_scores(spark, root))


def team_form_rolling(spark: SparkSession, root: str) -> DataFrame:
    return FR.team_form_rolling(_scores(spark, root))


def competition_summary(spark: SparkSession, root: str) -> DataFrame:
    return FR.competition_summary(_fixtures_int(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return FR.head_to_head(_fixtures_int(spark, root))


def team_xg_summary(spark: SparkSession, root: str) -> DataFrame:
    return FR.team_xg_summary(_scores(spark, root))


def xg_expected_points(spark: SparkSession, root: str) -> DataFrame:
    return FR.xg_expected_points(_fixtures_int(spark, root))


def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    return FR.team_elo_ratings(_fixtures_int(spark, root))


def team_poisson_strengths(spark: SparkSession, root: str) -> DataFrame:
    return FR.team_poisson_strengths(_scores(spark, root))


def season_outlook(spark: SparkSession, root: str) -> DataFrame:
    return FR.season_outlook(*_backfill(spark, root))


def keeper_substitutions(spark: SparkSession, root: str) -> DataFrame:
    return FR.keeper_substitutions(_keepers(spark, root))


def keeper_season_totals(spark: SparkSession, root: str) -> DataFrame:
    return FR.keeper_season_totals(_keepers(spark, root))


def keeper_goals_prevented(spark: SparkSession, root: str) -> DataFrame:
    return FR.keeper_goals_prevented(_keepers(spark, root))


def assist_pairs(spark: SparkSession, root: str) -> DataFrame:
    return FR.assist_pairs(_shots(spark, root))


def player_shot_totals(spark: SparkSession, root: str) -> DataFrame:
    return FR.player_shot_totals(_shots(spark, root))


def shot_conversion_by_distance(spark: SparkSession, root: str) -> DataFrame:
    return FR.shot_conversion_by_distance(_shots(spark, root))


def cumulative_match_xg(spark: SparkSession, root: str) -> DataFrame:
    return FR.cumulative_match_xg(_shots(spark, root))


def distinct_shooters_approx(spark: SparkSession, root: str) -> DataFrame:
    return FR.distinct_shooters_approx(_shots(spark, root))


def shot_xg_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return FR.shot_xg_quantiles(_shots(spark, root))


def goal_probability_model(spark: SparkSession, root: str) -> DataFrame:
    return FR.goal_probability_model(_shots(spark, root))


def goals_reconcile(spark: SparkSession, root: str) -> DataFrame:
    comps, pages = _football(spark, root)
    fx = FB.fixtures_internal(comps, pages)
    keepers, sh = FB.match_details(comps, pages, fx)
    return FR.goals_reconcile(FB.scores_from_fixtures(fx), keepers, sh)


def team_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return FR.team_name_variants(*_football(spark, root))


def schedule_changes(spark: SparkSession, root: str) -> DataFrame:
    tables = _football(spark, root)
    once = dedupe_keep_first(FB.fixtures_all_fetches(*tables), ["page_id", "match_id"], ["fixture_idx"])  # pages can repeat a match
    return FR.schedule_changes(once, FB.schedule_fetches(*tables))


def fixture_column_counts(spark: SparkSession, root: str) -> DataFrame:
    return FR.fixture_column_counts(_fixtures_int(spark, root))


def page_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    return FR.page_fetch_audit(_t(spark, root, "site_pages"))


def unchanged_refetches(spark: SparkSession, root: str) -> DataFrame:
    return FR.unchanged_refetches(_t(spark, root, "site_pages"))


# ---- hockey -----------------------------------------------------------------------------
def goalie_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows; each snapshot is also saved as a dated Parquet file under the work root."""
    rows = HK.goalie_snapshot(_t(spark, root, "site_pages"))
    HK.save_goalie_snapshots(rows, new_run_dir(spark, "goalie_snapshots"))
    return rows


def goalie_history(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots saved as files, read back across schemas, typed, and stored by full refresh."""
    snap_dir = new_run_dir(spark, "goalie_snapshots")
    HK.save_goalie_snapshots(HK.goalie_snapshot(_t(spark, root, "site_pages")), snap_dir)
    history = HK.history_from_snapshots(HK.snapshots_from_files(spark, snap_dir)).select(*HK.HISTORY_COLUMNS)
    target = new_run_dir(spark, "goalie_history")
    L.full_refresh(history, target)
    return L.read_current(spark, target)


def goalie_daily_deltas(spark: SparkSession, root: str) -> DataFrame:
    return HK.goalie_daily_deltas(HK.goalie_history(_t(spark, root, "site_pages")))


def goalie_team_splits(spark: SparkSession, root: str) -> DataFrame:
    return HK.goalie_team_splits(HK.goalie_history(_t(spark, root, "site_pages")))


def goalie_save_leaders(spark: SparkSession, root: str) -> DataFrame:
    return HK.goalie_save_leaders(HK.goalie_history(_t(spark, root, "site_pages")))


def goalie_column_renames(spark: SparkSession, root: str) -> DataFrame:
    return HK.goalie_column_renames(_t(spark, root, "site_pages"))


# ---- youth ------------------------------------------------------------------------------
def keeper_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Y.keeper_dimension(*_drive(spark, root))


def training_skills(spark: SparkSession, root: str) -> DataFrame:
    return Y.training_skills(*_drive(spark, root))


def training_behaviours(spark: SparkSession, root: str) -> DataFrame:
    return Y.training_behaviours(*_drive(spark, root))


def attendance(spark: SparkSession, root: str) -> DataFrame:
    """Attendance rows, stored by full refresh of the attendance table."""
    target = new_run_dir(spark, "attendance")
    L.full_refresh(Y.attendance(*_drive(spark, root)), target)
    return L.read_current(spark, target)


def attendance_validation(spark: SparkSession, root: str) -> DataFrame:
    """Line statuses; good rows go to an attendance table and bad lines to a quarantine table."""
    return Y.load_validated_attendance(*_drive(spark, root), new_run_dir(spark, "attendance_checked"))


def training_calendar(spark: SparkSession, root: str) -> DataFrame:
    return Y.training_calendar(*_drive(spark, root))


def attendance_rates(spark: SparkSession, root: str) -> DataFrame:
    return YR.attendance_rates(Y.attendance(*_drive(spark, root)))


def absence_reasons_summary(spark: SparkSession, root: str) -> DataFrame:
    return YR.absence_reasons_summary(Y.attendance(*_drive(spark, root)))


def session_turnout(spark: SparkSession, root: str) -> DataFrame:
    return YR.session_turnout(Y.attendance(*_drive(spark, root)))


def attendance_streaks(spark: SparkSession, root: str) -> DataFrame:
    return YR.attendance_streaks(Y.attendance(*_drive(spark, root)))


def keeper_training_minutes(spark: SparkSession, root: str) -> DataFrame:
    return YR.keeper_training_minutes(Y.training_skills(*_drive(spark, root)))


def weekly_training_load(spark: SparkSession, root: str) -> DataFrame:
    return YR.weekly_training_load(Y.training_skills(*_drive(spark, root)))


def youth_training_load(spark: SparkSession, root: str) -> DataFrame:
    return Y.youth_training_load(*_drive(spark, root), new_run_dir(spark, "youth"))


def training_attendance_conflicts(spark: SparkSession, root: str) -> DataFrame:
    files, lines = _drive(spark, root)
    return YR.training_attendance_conflicts(Y.skill_long(files, lines), Y.attendance(files, lines), files)


def roster_attendance_link(spark: SparkSession, root: str) -> DataFrame:
    files, lines = _drive(spark, root)
    return YR.roster_attendance_link(Y.attendance(files, lines), Y.keeper_dimension(files, lines), files)


def keeper_profile(spark: SparkSession, root: str) -> DataFrame:
    files, lines = _drive(spark, root)
    return YR.keeper_profile(
        Y.keeper_dimension(files, lines),
        MS.body_measurements(_t(spark, root, "workbook_files")),
        Y.attendance(files, lines),
        Y.training_skills(files, lines),
        files,
    )


def export_version_diff(spark: SparkSession, root: str) -> DataFrame:
    return YR.export_version_diff(*_drive(spark, root))


def export_date_formats(spark: SparkSession, root: str) -> DataFrame:
    return date_formats.export_date_formats(*_drive(spark, root))


def training_table_retype(spark: SparkSession, root: str) -> DataFrame:
    """Training starts as timestamps; the stored table keeps their text."""
    return training_table.training_table_retype(*_drive(spark, root), new_run_dir(spark, "training_table"))


def measurement_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return MS.measurement_percentiles(_t(spark, root, "workbook_files"))


def body_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Goalkeeper measurements, stored by full refresh of the measurements table."""
    return MS.load_body_measurements(_t(spark, root, "workbook_files"), new_run_dir(spark, "body_measurements"))


def body_measurements_all_positions(spark: SparkSession, root: str) -> DataFrame:
    return MS.body_measurements_all_positions(_t(spark, root, "workbook_files"))


def measure_column_fill(spark: SparkSession, root: str) -> DataFrame:
    return MS.measure_column_fill(_t(spark, root, "workbook_files"))


def duplicate_workbook_files(spark: SparkSession, root: str) -> DataFrame:
    return MS.duplicate_workbook_files(_t(spark, root, "workbook_files"), _t(spark, root, "drive_files"))


def measurement_growth(spark: SparkSession, root: str) -> DataFrame:
    return MS.measurement_growth(_t(spark, root, "workbook_files"))


def measurement_median_approx(spark: SparkSession, root: str) -> DataFrame:
    return MS.measurement_median_approx(_t(spark, root, "workbook_files"))


# ---- streaming --------------------------------------------------------------------------
def fixture_stream_load(spark: SparkSession, root: str) -> DataFrame:
    from scorelake.streaming import incremental as S

    return S.fixture_stream_load(spark, _t(spark, root, "competitions"), f"{root}/site_pages.parquet", new_run_dir(spark, "fixture_stream"))


def match_page_stream_shots(spark: SparkSession, root: str) -> DataFrame:
    from scorelake.streaming import incremental as S

    comps, pages = _football(spark, root)
    return S.match_page_stream_shots(spark, comps, pages, f"{root}/site_pages.parquet", new_run_dir(spark, "match_stream"))


def goalie_history_stream(spark: SparkSession, root: str) -> DataFrame:
    from scorelake.streaming import incremental as S

    return S.goalie_history_stream(spark, f"{root}/site_pages.parquet", new_run_dir(spark, "goalie_stream"))


def attendance_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    from scorelake.streaming import incremental as S

    return S.attendance_stream_counts(spark, _t(spark, root, "drive_files"), f"{root}/export_lines.parquet", new_run_dir(spark, "attendance_stream"))
