"""The jobs: each module holds the plans of one domain. A job function takes a
SparkSession and the folder of landed tables; the DataFrame-level functions
beside it take and return DataFrames so jobs compose."""
