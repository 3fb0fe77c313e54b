"""Query plans of the warehouse: matching, loading, incremental state and reports."""
