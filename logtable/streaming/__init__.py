"""Standing (Structured Streaming) forms of the application's jobs.

Each ``*_stream`` function starts a streaming query over topic folders with a
checkpoint and returns it; running it again with the same checkpoint resumes
where it stopped, without losing or repeating rows. The functions named after
queries run their stream over a data folder to the end (``availableNow``) in a
fresh folder under the shared work root and return the result read back.
"""

__all__ = [
           ]
