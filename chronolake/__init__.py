"""A historical lakehouse on Spark: immutable raw data, validated current state, SCD Type 2 history and tested marts."""
