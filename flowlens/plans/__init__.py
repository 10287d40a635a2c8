"""Read-only analyses. Each ``.sql`` file is a query's reference implementation, used in tests."""
