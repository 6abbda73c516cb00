"""Reusable column expressions shared by the jobs."""
