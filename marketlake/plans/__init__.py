"""Jobs: read the tables of a warehouse folder, run one report or job, return its DataFrame.

Each job takes (spark, root), where root is the folder that holds one
`<table>.parquet` per stored table. Reports run as of the start of the hour
after the newest stored bar unless a `now` is given.
"""
