"""Report output in JSON Lines format."""

from pyspark.sql import DataFrame


def write_report(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``<output_dir>/<name>.json``, overwriting any existing report, and read it back with the same schema."""
    path = f"{output_dir}/{name}.json"
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return df.sparkSession.read.json(path, df.schema, mode="FAILFAST")
