"""Batch jobs: each reads tables, applies operators and publishes its outputs.

Each job writes a new version of its own subdirectory of the output directory, named after the job
(see :mod:`quayside.sources.versions`). Rerunning a job replaces all its outputs atomically.
"""
