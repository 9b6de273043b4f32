"""JSON API sources.

The interface between fetching and loading is a table with one row per HTTP attempt
(``RESPONSE_SCHEMA`` in ``fetch``). ``requests`` plans the calls and ``fetch`` executes them;
``paging`` selects the pages to load; ``records``, ``series`` and ``fields`` parse response bodies
into rows; ``traffic`` audits the calls; and ``source`` combines these steps for the loader.
"""
