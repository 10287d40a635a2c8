"""The on-call report: top customers by traffic and the causes of their connection failures."""
