"""The jobs. Each is a function of a session and `inputs` that returns its main table.

`inputs` is a folder of Parquet tables or a mapping from table names to DataFrames and paths; see
`blotter.sources.inputs`. A job that writes files also takes `output`, the folder for them.
"""
