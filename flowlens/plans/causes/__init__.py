"""Root cause analysis of connection failures: metric trends, reasons, modules and patterns."""
