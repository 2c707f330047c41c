"""Structured Streaming jobs: live window indicators and live risk alerts.

Track rows arrive as a file stream and may be out of time order within a video. Each
micro-batch is first stored under its batch id (a replayed batch overwrites its own folder, so a
restart never duplicates rows). Then only the chunks of video that it touches are summed up anew
(``operators.partial``), and the windows of a video follow from the sums of its chunks: a video
that arrives in many files costs little more than one that arrives at once, and live results equal
the batch job's. A window is emitted once it is closed: its end lies ``lateness_sec`` behind the
latest time seen in its video, or the stream has drained.
"""
