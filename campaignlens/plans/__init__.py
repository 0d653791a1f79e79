"""End-to-end jobs: stamped layer snapshots, the bronze → silver → gold refresh, SQL serving
and incremental merges."""
