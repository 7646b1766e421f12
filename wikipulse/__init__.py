"""wikipulse: Lambda-architecture analytics for streams of wiki edit events on Spark.

Layers, each a set of DataFrame -> DataFrame functions shared by batch and streaming:

* ``sources``   read and write the feed, the keyed record stream, the JSON archive,
                batch views and epoch snapshots;
* ``functions`` column expressions: strict JSON decoding, event time, ordering, labels;
* ``operators`` counts, audits, windows, serving figures, trends and sketches;
* ``streaming`` the speed layer (watermarked sliding windows, epoch snapshots) and the
                archive delivery stream;
* ``plans``     whole jobs over a dataset folder, as a data team schedules them.
"""

__version__ = "0.1.0"
