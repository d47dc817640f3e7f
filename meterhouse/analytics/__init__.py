"""Read-only reports on the fact table. Each takes a session and a warehouse directory.

Revenue is the exact sum of ``monto_total_usd``, including refunds. A report excludes a fact row only
if a dimension member that it requires is unknown.
"""
