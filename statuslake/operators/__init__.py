"""DataFrame -> DataFrame operators over statuses, raw lines, hits and run logs."""
