"""Readers of the raw inputs: the landed block feed, price loads, a node's RPC service."""
