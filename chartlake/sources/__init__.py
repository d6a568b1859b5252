"""Reading and writing the layers: landed JSON, stage Parquet, history Parquet."""
