"""Plans: end-to-end jobs over a folder of lab tables, each returning a DataFrame.

Every job takes the session and the folder holding the tables and returns a
lazy DataFrame (jobs that must write first, such as ingestion or model
training, do so before returning).
"""
