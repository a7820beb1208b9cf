"""Structured Streaming jobs.

Each ``start_*`` function starts a query over an :class:`~brokerlake.streaming.inbox.Inbox`. Each
``stream_*`` function replays stored tables through one of them and returns the final table.
"""
