"""Business logic, implemented as DataFrame transformations.

Operators never read the system clock, load inputs or publish outputs; the jobs in ``plans`` do.
The few that reuse an intermediate result write it to scratch storage with ``materialize``.
"""
