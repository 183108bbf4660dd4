"""End-to-end jobs. Each job takes a SparkSession and a folder of tables
(``<folder>/<name>.parquet``) and returns a DataFrame; writing jobs also take
an output location."""
