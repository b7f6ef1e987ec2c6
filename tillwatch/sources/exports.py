"""JSON Lines exports for systems that do not read Parquet."""

from pyspark.sql import DataFrame

from tillwatch.sources import files


def export_new_documents(documents: DataFrame, output_dir: str, id_field: str) -> None:
    """Append each ``document`` whose ``doc_id`` does not match the ``id_field`` of an already exported document.

    Idempotent: rerunning, even after a failure, leaves one document per ID.
    """
    spark = documents.sparkSession
    if files.exists(spark, output_dir):
        exported_ids = (
            spark.read.schema(f"{id_field} string").json(output_dir).toDF("doc_id")
        )
        documents = documents.join(exported_ids, "doc_id", "left_anti")
    documents.select("document").write.mode("append").text(output_dir)


def export_missing_lines(lines: DataFrame, output_dir: str) -> None:
    """Idempotently append the lines missing from ``output_dir``, preserving duplicate counts."""
    spark = lines.sparkSession
    missing = (
        lines.exceptAll(spark.read.text(output_dir))
        if files.exists(spark, output_dir)
        else lines
    )
    missing.write.mode("append").text(output_dir)
