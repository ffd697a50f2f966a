"""Idempotent batch jobs that write to the lake. Each can be rerun without duplicating or losing rows."""
