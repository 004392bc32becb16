"""Low-latency variants of the two most expensive jobs, for dashboards and consumers that need final results in seconds.

A watermark closes their windows. Late records go to a side output, whereas the exact jobs include them.
"""
