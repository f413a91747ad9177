"""Batch jobs that write or publish data. Jobs are idempotent: rerunning after a failure gives the same outputs."""
