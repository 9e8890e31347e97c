"""Delivery of bodies to the table store and the log store."""
