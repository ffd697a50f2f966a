"""Fitted and iterative models of traffic and signal."""
