"""Batch jobs. Jobs that maintain a table are safe to rerun after a failure at any point."""
