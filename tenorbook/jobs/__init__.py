"""Batch jobs that publish reports and maintain tables with incremental upserts."""
