"""Trade indicators computed from the published tables.

Some scan their input twice, which is cheap for a stored table. Call `materialize` on expensive
inputs first to avoid recomputing them.
"""
