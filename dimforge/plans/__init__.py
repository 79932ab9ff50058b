"""Jobs over the warehouse tables.  Each job is a function of a Spark
session, a folder of ``<table>.parquet`` inputs and its parameters, and
returns a DataFrame; ``<job>.sql`` files beside them state in DuckDB SQL
what a job returns."""
