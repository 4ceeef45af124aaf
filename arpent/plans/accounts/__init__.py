"""Account and history pipelines: batch updates, data retention, and admin views."""
