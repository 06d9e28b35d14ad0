"""voltsurvey: Spark jobs for household-survey and census microdata.

The package estimates how many households could charge an electric vehicle at
home.  It loads coded survey tables and census dwelling records, cleans and
audits their codebooks, decodes answers, reshapes multi-select questions,
joins households to vehicles and people, and reports shares, crosstabs and
weighted estimates.

Layout:

* ``sources``   - typed table readers, CSV readers in the survey export
                  dialects, a recursive file catalog, and table sinks.
* ``functions`` - Column builders: text cleaning, snake case, strict
                  (NULL-propagating) means, percent text, lenient casts.
* ``operators`` - DataFrame operators: latest row per key, literal-map
                  decoding, column profiles, crosstabs with margins, keyed
                  merges.
* ``plans``     - the analyses themselves, one function per report.
* ``streaming`` - Structured Streaming ingestion of questionnaires.
"""

__version__ = "0.1.0"
