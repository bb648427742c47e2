"""Jobs over a folder of tables: each takes a Spark session and the folder and returns a DataFrame."""
