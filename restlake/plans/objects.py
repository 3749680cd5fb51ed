"""Jobs over queued uploads and ranged download replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restlake.operators import objects
from restlake.plans import catalog
from restlake.session import written
from restlake.sources.tables import read_table


def upload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every queued upload screened against its method, with its mode and chunks."""
    uploads = read_table(spark, data_dir, "uploads")
    screened = objects.screen(uploads, catalog.methods(spark, data_dir))
    return objects.plan_uploads(screened)


def read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued upload files with byte size and a type guessed from the extension."""
    return objects.describe_objects(read_table(spark, data_dir, "uploads"))


def screen_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit or reject each queued upload by its method's media rules."""
    uploads = read_table(spark, data_dir, "uploads")
    return objects.screen(uploads, catalog.methods(spark, data_dir)).select(
        "object_id", "type", "admitted", "reason")


def media_upload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload's admission, mode and chunk count.

    Writes the admitted plan and the rejected objects below the shared folder.
    """
    plan = upload_plan(spark, data_dir).select("object_id", "admitted", "reason", "mode", "n_chunks") \
        .checkpoint(eager=True)
    written(plan.where("admitted"), "uploads", "plan")
    written(plan.where("not admitted"), "uploads", "rejected")
    return plan


def split_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte ranges of every admitted upload, with a digest per chunk."""
    return objects.split_chunks(upload_plan(spark, data_dir))


def upload_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued upload volume per API, media type and mode."""
    plan = upload_plan(spark, data_dir)
    return plan.groupBy("api", "type", "mode").agg(
        F.count("*").alias("objects"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.count_if(~F.col("admitted")).alias("rejected"))


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return objects.parse_replies(read_table(spark, data_dir, "media_replies"))


def media_download_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: total, received prefix, gaps, overlaps, completeness, digest.

    Complete objects are written with their bytes, in pieces, and a defect
    report of the others, below the shared folder.
    """
    replies = _replies(spark, data_dir)
    measured = objects.measure_downloads(replies).checkpoint(eager=True)
    stored = written(objects.assemble_downloads(replies, measured), "downloads", "objects")
    written(measured.where("not complete"), "downloads", "defects")
    return measured.join(stored.where("sha256 is not null").select("object_id", "sha256"), "object_id", "left")


def download_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes received from the start, and the fraction done, after each reply."""
    fraction = F.when(F.col("total") > 0, F.col("received") / F.col("total")).otherwise(F.lit(0.0))
    return objects.download_progress(_replies(spark, data_dir)).select(
        "object_id", "request_no", "good", "received", fraction.cast("double").alias("fraction"))


READ_OBJECTS_SQL = """
WITH o AS (SELECT object_id, file_name, size AS declared, octet_length(content) AS size,
                  CASE WHEN strpos(file_name, '.') > 0 THEN lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) END AS ext
           FROM uploads)
SELECT object_id, file_name, ext,
       CASE ext WHEN 'pdf' THEN 'application/pdf' WHEN 'png' THEN 'image/png' WHEN 'jpg' THEN 'image/jpeg'
                WHEN 'jpeg' THEN 'image/jpeg' WHEN 'csv' THEN 'text/csv' WHEN 'txt' THEN 'text/plain'
                WHEN 'gz' THEN 'application/gzip' WHEN 'mp4' THEN 'video/mp4' WHEN 'html' THEN 'text/html'
                WHEN 'svg' THEN 'image/svg+xml' WHEN 'json' THEN 'application/json'
                WHEN 'xlsx' THEN 'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet'
                ELSE 'application/octet-stream' END AS guessed_mime,
       size, coalesce(declared IS NOT NULL AND declared <> size, false) AS size_mismatch
FROM o
"""
