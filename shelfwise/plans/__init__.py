"""Multi-table reports, runnable jobs and the job catalog."""
