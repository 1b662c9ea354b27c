"""Named jobs: each reads the tables of a data folder and returns its result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet table per name
(``cell_grid``, ``layout_catalog``, ``upload_files``, ``staff_source``,
``category_domains``). The work itself lives in ``sheetwright.plans``; these functions only
wire tables to plans, so a team can schedule any of them by name.

Jobs that must leave a table behind write it under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return a frame that reads the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.layouts import load_domains, load_layouts
from sheetwright.plans import (audit, export, ingest, models, pay_runs, publication, staff,
                               time_entries, workforce)
from sheetwright.plans.column_roles import column_roles, payroll_like, unmapped_sheets
from sheetwright.plans.foreign import field_positions, foreign_records
from sheetwright.plans.grid_forms import lettered_to_list
from sheetwright.plans.normalize import (as_cells, data_rows, label_grid, normalize,
                                         records_with_source, with_header_type)
from sheetwright.session import stable_path, work_path
from sheetwright.sinks.published import replace_table
from sheetwright.sinks.tables import materialize, write_table
from sheetwright.sources import uploads
from sheetwright.sources.tables import read_table


# ---- inputs -------------------------------------------------------------------------------

def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_grid")


def _layouts(spark: SparkSession, data_dir: str):
    return load_layouts(read_table(spark, data_dir, "layout_catalog"))


def _domains(spark: SparkSession, data_dir: str):
    return load_domains(read_table(spark, data_dir, "category_domains"))


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_source")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize(_grid(spark, data_dir), _layouts(spark, data_dir))


def _sourced(spark: SparkSession, data_dir: str) -> DataFrame:
    layouts = _layouts(spark, data_dir)
    return records_with_source(data_rows(_grid(spark, data_dir), layouts))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_rows(_grid(spark, data_dir), _layouts(spark, data_dir))


def _rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows written once as a table, for jobs that read them more than once: every
    reader then scans the table instead of recomputing labelling and field mapping."""
    return materialize(_rows(spark, data_dir), work_path(spark, "data_rows"))


def _labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_grid(_grid(spark, data_dir), _layouts(spark, data_dir))


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_header_type(_grid(spark, data_dir), _layouts(spark, data_dir))


# ---- canonical records --------------------------------------------------------------------

def normalize_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged grid -> canonical deduplicated records, written as a table."""
    return materialize(_records(spark, data_dir), work_path(spark, "canonical_records"))


def typed_payroll_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.typed_records(_records(spark, data_dir))


def staff_on_date(spark: SparkSession, data_dir: str, day: str = "2024-06-28") -> DataFrame:
    return workforce.staff_on_date(_records(spark, data_dir), day)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.row_count(_records(spark, data_dir))


def result_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.result_order(_records(spark, data_dir))


# ---- workforce reports --------------------------------------------------------------------

def daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.daily_headcount(_records(spark, data_dir))


def headcount_by_fortnight(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.headcount_by_fortnight(_records(spark, data_dir))


def payroll_cost_by_fortnight(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.payroll_cost_by_fortnight(_records(spark, data_dir))


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.employment_spells(_records(spark, data_dir))


def rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.rate_changes(_records(spark, data_dir))


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.employee_directory(_records(spark, data_dir))


def position_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.position_mix_by_year(_records(spark, data_dir))


def emp_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.emp_type_transitions(_records(spark, data_dir))


def hires_and_leavers_by_fortnight(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.hires_and_leavers_by_fortnight(_records(spark, data_dir))


def top_rates_by_fortnight(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.top_rates_by_fortnight(_records(spark, data_dir))


def rate_percentiles_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.rate_percentiles_by_position(_records(spark, data_dir))


def approx_rate_quantiles_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.approx_rate_quantiles_by_position(_records(spark, data_dir))


def approx_distinct_employees_by_fortnight(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.approx_distinct_employees_by_fortnight(_records(spark, data_dir))


def namesake_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.namesake_candidates(_records(spark, data_dir))


def employee_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.employee_rate_history(_records(spark, data_dir))


def payroll_cost_by_unit_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.payroll_cost_by_unit_year(_sourced(spark, data_dir),
                                               _layouts(spark, data_dir))


def dense_headcount_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.dense_headcount_grid(_sourced(spark, data_dir))


def backpay_owed(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_runs.backpay_owed(_rows(spark, data_dir))


def fortnight_payslips(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_runs.fortnight_payslips(_rows(spark, data_dir))


def retention_by_hire_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_runs.retention_by_hire_cohort(_records(spark, data_dir))


# ---- grid audits --------------------------------------------------------------------------

def lettered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return lettered_to_list(_grid(spark, data_dir))


def running_header_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.running_header_count(_typed(spark, data_dir), _layouts(spark, data_dir))


def sheet_header_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.sheet_header_count(_typed(spark, data_dir), _layouts(spark, data_dir))


def sheet_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.sheet_quality_report(_labeled(spark, data_dir), _layouts(spark, data_dir))


def unmatched_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.unmatched_sheets(_typed(spark, data_dir))


def period_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.period_coverage_gaps(_labeled(spark, data_dir), _layouts(spark, data_dir))


def rejected_data_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    allowed = _domains(spark, data_dir)["emp_type"]
    return audit.rejected_data_rows(_labeled(spark, data_dir), _layouts(spark, data_dir), allowed)


def category_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.category_value_profile(_labeled(spark, data_dir), _layouts(spark, data_dir),
                                        _domains(spark, data_dir))


def duplicate_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_record_audit(_rows(spark, data_dir))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.conflicting_duplicates(_rows(spark, data_dir))


def cross_layout_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.cross_layout_conflicts(_rows(spark, data_dir))


def extra_workbook_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.extra_workbook_overlap(_rows_table(spark, data_dir), _grid(spark, data_dir))


def late_filed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_filed_records(_rows_table(spark, data_dir))


def invalid_serial_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.invalid_serial_cells(_rows(spark, data_dir))


def row_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.row_id_mismatch(_rows(spark, data_dir))


def workbook_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows_table(spark, data_dir)
    return audit.workbook_summary(_grid(spark, data_dir), rows, records_with_source(rows))


def sheet_period_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.sheet_period_index(_grid(spark, data_dir), _layouts(spark, data_dir))


def layout_branch_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.layout_branch_union(_grid(spark, data_dir), _layouts(spark, data_dir))


def workbook_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.workbook_copy_groups(_rows(spark, data_dir))


# ---- employee source ----------------------------------------------------------------------

def load_staff_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.load_staff(_staff(spark, data_dir))


def enrich_staff_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the source records and write them as newline-delimited JSON."""
    enriched = staff.enrich_staff(_staff(spark, data_dir), _domains(spark, data_dir))
    path = work_path(spark, "enriched_staff")
    staff.write_ndjson(enriched, path)
    return spark.read.schema(enriched.schema).option("dateFormat", "yyyy-MM-dd").json(path)


def daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.daily_facts(_staff(spark, data_dir))


def staff_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.staff_source_profile(_staff(spark, data_dir))


def staff_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.staff_duplicate_records(_staff(spark, data_dir))


def staff_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.staff_interval_check(_staff(spark, data_dir))


def staff_headcount_by_fortnight(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.staff_headcount_by_fortnight(staff.daily_facts(_staff(spark, data_dir)))


def staff_record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = staff.load_staff(_staff(spark, data_dir))
    return staff.staff_record_reconciliation(valid, _records(spark, data_dir))




def post_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the days typed in by hand. Writes the posted days as a table of payroll records and the
    other entries, with their status, as another; returns all entries."""
    out = work_path(spark, "time_entries")
    entries = materialize(time_entries.post_time_entries(
        read_table(spark, data_dir, "time_entries"), _staff(spark, data_dir)), f"{out}/entries")
    write_table(entries.where("status = 'posted'").drop("status"), f"{out}/posted")
    write_table(entries.where("status != 'posted'"), f"{out}/set_aside")
    return entries


# ---- uploads ------------------------------------------------------------------------------

def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_files")


def stage_uploads_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet of every uploaded workbook as grid rows, in a table that each run replaces; what
    couldn't be read is listed in another one."""
    stage = work_path(spark, "grid_stage")
    ingest.stage_uploads(_uploads(spark, data_dir), stage)
    replace_table(ingest.staged_errors(spark, stage), stable_path(spark, "grid_errors", data_dir))
    return replace_table(ingest.staged_grid(spark, stage), stable_path(spark, "grid", data_dir))


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded workbooks (loose or zipped) -> staged grid -> canonical records table."""
    return ingest.ingest(_uploads(spark, data_dir), _layouts(spark, data_dir),
                         work_path(spark, "grid_stage"), work_path(spark, "canonical_records"))


def xlsx_scan_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    scanned = uploads.scan_workbooks(uploads.workbook_members(_uploads(spark, data_dir)),
                                     mode="catalog")
    return uploads.scan_errors(scanned).select("filepath", "sheet", "error_kind")


def sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    scanned = uploads.scan_workbooks(uploads.workbook_members(_uploads(spark, data_dir)),
                                     mode="catalog")
    return uploads.sheet_catalog(scanned)


def upload_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_inventory(_uploads(spark, data_dir))


# ---- export -------------------------------------------------------------------------------

def relayout_records(spark: SparkSession, data_dir: str, layout_id: int = 2) -> DataFrame:
    return export.relayout_records(_records(spark, data_dir), _layouts(spark, data_dir), layout_id)


def export_payroll_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facts -> one workbook per unit and year, one sheet per fortnight; the manifest."""
    out = work_path(spark, "export")
    return export.export_workbooks(_staff(spark, data_dir), _layouts(spark, data_dir),
                                   _domains(spark, data_dir), f"{out}/workbooks",
                                   f"{out}/manifest")


def export_payroll_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export workbooks bundled into one zip archive per year; the archive listing."""
    out = work_path(spark, "export")
    manifest = export.export_workbooks(_staff(spark, data_dir), _layouts(spark, data_dir),
                                       _domains(spark, data_dir), f"{out}/workbooks",
                                       f"{out}/manifest")
    return export.export_archives(manifest, f"{out}/archives", f"{out}/archive_manifest")


def clean_uploaded_workbooks(spark: SparkSession, data_dir: str, layout_id: int = 3,
                             rows_per_sheet: int = 50) -> DataFrame:
    """Rewrite the upload folder as clean workbooks in one layout, and read them back as a grid.
    Files that couldn't be read are listed in a table beside the workbooks."""
    stage, out = work_path(spark, "grid_stage"), work_path(spark, "clean")
    layouts = _layouts(spark, data_dir)
    records = ingest.ingest(_uploads(spark, data_dir), layouts, stage, f"{out}/records")
    write_table(ingest.staged_errors(spark, stage), f"{out}/unreadable")
    export.clean_workbooks(records, layouts, layout_id, f"{out}/workbooks", rows_per_sheet)
    written = uploads.read_upload_folder(spark, f"{out}/workbooks", glob="*.xlsx")
    inside = F.substring_index("path", f"/{out.rsplit('/', 1)[1]}/workbooks/", -1)
    return uploads.grid_rows(uploads.scan_workbooks(uploads.workbook_members(
        written.withColumn("path", inside))))


def roundtrip_export_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.roundtrip_check(_staff(spark, data_dir), _layouts(spark, data_dir),
                                  _domains(spark, data_dir))


# ---- learned checks -----------------------------------------------------------------------

def rate_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-days whose rate is improbable for their position and employment type."""
    return models.rate_anomalies(_records(spark, data_dir))


def _named_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    layouts = _layouts(spark, data_dir)
    return models.with_name_text(data_rows(_grid(spark, data_dir), layouts, keep_cells=True), layouts)


def identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """One employee id for every written variant of a person, linked to source records."""
    return models.resolve_identities(_named_rows(spark, data_dir), _records(spark, data_dir),
                                     _staff(spark, data_dir))


def column_role_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each column holds in the sheets whose header no layout knows."""
    labeled = _labeled(spark, data_dir)
    known = labeled.where("header_type is not null").select("filepath", "sheet").distinct()
    unknown = labeled.where(payroll_like()).join(known, ["filepath", "sheet"], "left_anti")
    roles = column_roles(unknown, _named_rows(spark, data_dir))
    return (roles.select("filepath", "sheet", F.explode("roles").alias("role"))
            .select("filepath", "sheet", (F.col("role.column") + 1).alias("column"),
                    F.col("role.field").alias("predicted_field"), F.col("role.fit").alias("score")))


def normalize_foreign_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical records of the sheets whose layout nobody has described, written as a table; the
    sheets that couldn't be mapped are listed in another one beside it."""
    grid, out = read_table(spark, data_dir, "foreign_grid"), work_path(spark, "foreign")
    rows = as_cells(grid).where(payroll_like())
    roles = column_roles(rows, _named_rows(spark, data_dir))
    positions = materialize(field_positions(roles), f"{out}/positions")
    write_table(unmapped_sheets(grid, positions), f"{out}/unmapped_sheets")
    return materialize(foreign_records(grid, positions), f"{out}/records")


# ---- the published table ------------------------------------------------------------------

def withdraw_workbooks(spark: SparkSession, data_dir: str, ending: str = "2021.xlsx") -> DataFrame:
    """Publish the records of all workbooks at a stable path, then withdraw the workbooks whose path
    has this ``ending``. Returns the published table afterwards."""
    root = stable_path(spark, "payroll", data_dir)
    publication.publish_workbooks(_rows(spark, data_dir), root)
    workbooks = _grid(spark, data_dir).select("filepath").where(F.col("filepath").endswith(ending))
    return publication.withdraw_workbooks(spark, root, workbooks)
