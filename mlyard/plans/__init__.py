"""End-to-end jobs. Each public function takes (spark, folder) and returns a DataFrame."""
