"""Runnable jobs and the workflows that publish tables."""
