"""Graph algorithms for trade networks and the conversion table.

Spark partitions the work into chunks of bounded size, and NumPy processes each chunk in memory.
"""
