"""Structured Streaming jobs.

Each job is a ``StreamJob`` subclass that can be started, stopped and resumed on any stream with the required columns.
A matching wrapper function runs the job to completion over a stored table and returns the result. Jobs expect
micro-batches in arrival order unless they are documented as order-independent; rows within a micro-batch may be in
any order.
"""
