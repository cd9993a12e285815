"""Batch jobs: read warehouse tables, apply operators and write the results.

Most plans take a `Transaction` as their first argument, so that several can be combined and
published as one version. Run a single one with `warehouse.run(plan, ...)`.
"""
