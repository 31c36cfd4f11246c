"""The shop's analyses and jobs, one package per domain.

Each package contains DataFrame transformations, jobs that persist their results, `queries` that run them on a
directory of exports, and a `sql` directory of reference queries that the tests use to verify exact results.
"""
