"""The analyses: each public function takes DataFrames (or a session and a
folder of tables) and returns the report as a DataFrame."""
