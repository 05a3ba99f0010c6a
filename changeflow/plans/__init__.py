"""Runnable jobs: each takes a session and a folder of landed tables and returns a
DataFrame.  Jobs that must keep tables write them below ``changeflow.session.dataset_root``."""
