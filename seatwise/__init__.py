"""Class-schedule and room-booking analytics on Apache Spark.

``seatwise.jobs`` holds runnable jobs over a folder of registrar tables;
``seatwise.plans`` the analyses as DataFrame functions over the cleaned
schedule; ``seatwise.operators``, ``seatwise.functions`` and
``seatwise.sources`` the building blocks they share.
"""
