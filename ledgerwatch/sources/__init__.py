"""Readers for the transaction topic, the labelled history file and the stores."""
