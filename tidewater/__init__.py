"""tidewater: Spark-native analytics for commerce event streams, sports feeds and retail loads.

The library is a set of DataFrame transforms.  Operators take DataFrames and return
DataFrames; sources and sinks do the I/O; plans assemble whole jobs; the streaming
package runs the same transforms as checkpointed Structured Streaming queries.
"""

from tidewater.session import configure, checkpoint_root

__all__ = ["configure", "checkpoint_root"]
