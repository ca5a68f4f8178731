"""Inputs: the upload listing, decoded sheet rows, replies and rule tables."""
