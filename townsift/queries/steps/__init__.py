"""Queries that run each step of the two pipelines in isolation against its input table.

They show the effect of a single step on real rows, which helps when debugging unexpected output from a larger job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.functions import amounts, text, urls
from townsift.operators import extract, fetching, filters, lookup
from townsift.operators.searches import valid_searches
from townsift.operators.skew import salted_join
from townsift.plans import details, spend
from townsift.plans.project import RAW_CITIES, SpendProject
from townsift.plans.source_files import parse_address_files
from townsift.queries import inputs
from townsift.queries.inputs import JOB_SITE
from townsift.sources import warehouse
from townsift.sources.landing import explode_lines, filter_by_kind
from townsift.sources.markup import Field, Selection, select_markup
from townsift.sources.scratch import new_folder_path
from townsift.sources.tables import read_table


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw addresses from the catalog by namespace and table name."""
    return warehouse.scan_table(
        spark,
        inputs.create_input_namespace(spark, data_dir, "raw_addresses"),
        "raw_addresses",
    )


def append_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw addresses and then the landed file records to a new raw table, and read it back."""
    namespace = inputs.create_input_namespace(spark, data_dir)
    raw_df = read_table(spark, data_dir, "raw_addresses")
    landed_df = read_table(spark, data_dir, "landed_files")
    for batch_df in (
        raw_df,
        parse_address_files(landed_df).records.select(*raw_df.columns),
    ):
        warehouse.append_raw(batch_df, namespace, "addresses")
    return warehouse.scan_table(spark, namespace, "addresses").drop(warehouse.LOAD_ID)


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged addresses as a view over both raw tables and return its rows."""
    return SpendProject(
        spark,
        inputs.create_input_namespace(spark, data_dir, "raw_addresses", "raw_cities"),
    ).publish_addresses()


def publish_locality_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged addresses view using the locality list, which grows with the data."""
    project = SpendProject(
        spark, inputs.create_input_namespace(spark, data_dir, "raw_addresses")
    )
    project.load_rows(
        RAW_CITIES, read_table(spark, data_dir, "raw_localities").toDF("city")
    )
    return project.publish_addresses()


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the spend totals per city to a catalog table and read it back."""
    totals_df = spend.spend_by_city(inputs.load_staged_addresses(spark, data_dir))
    return warehouse.publish_table(
        totals_df, inputs.create_input_namespace(spark, data_dir), "spend_by_city"
    )


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with a null address."""
    return filters.drop_nulls(read_table(spark, data_dir, "raw_addresses"), "address")


def exclude_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the country headings out of the raw localities."""
    return filters.exclude_values(
        read_table(spark, data_dir, "raw_localities"),
        "locality",
        spend.COUNTRY_HEADINGS,
    )


def filter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each valid user agent string across all landed lists."""
    lines_df = explode_lines(
        filter_by_kind(read_table(spark, data_dir, "landed_files"), "agents")
    )
    return (
        filters.filter_lines(lines_df, "value")
        .groupBy("value")
        .agg(F.count("*").alias("lines"))
    )


def line_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the four countries appear as a line in each address."""
    countries = {
        name.lower().replace(" ", "_"): F.lit(name.upper())
        for name in spend.COUNTRY_HEADINGS
    }
    match_cols = (
        text.matches_address_line(F.col("address"), term).alias(name)
        for name, term in countries.items()
    )
    return read_table(spark, data_dir, "raw_addresses").select(
        "company_id", "address", *match_cols
    )


def tag_by_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each raw row with the greatest city or locality name that matches its address."""
    raw_places_df = read_table(spark, data_dir, "raw_cities").union(
        read_table(spark, data_dir, "raw_localities")
    )
    places_df = spend.stage_cities(raw_places_df).toDF("place")
    return lookup.tag_by_dictionary(
        read_table(spark, data_dir, "raw_addresses"), "address", places_df, "place"
    )


def greatest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address with its greatest matching city name, or null if there is no match."""
    raw_df = read_table(spark, data_dir, "raw_addresses")
    matched_df = inputs.cities(spark, data_dir).with_line_matches(
        raw_df, F.col("address"), "found"
    )
    return matched_df.select(
        "company_id", "address", text.greatest_match(F.col("found")).alias("city")
    )


def default_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per city, labelling unmatched and null addresses as OTHER."""
    labelled_df = greatest_match(spark, data_dir).select(
        text.fill_null_label(F.col("city")).alias("city")
    )
    return labelled_df.groupBy("city").agg(F.count("*").alias("n_records"))


def spend_by_city_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's aggregates along with the spend amount used as a grouping key."""
    return spend.spend_by_city_amount(inputs.load_staged_addresses(spark, data_dir))


def order_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spend mart without using the catalog."""
    return spend.spend_mart(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "raw_cities"),
    )


def clean_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw locality with its cleaned name."""
    return read_table(spark, data_dir, "raw_localities").withColumn(
        "cleaned", text.clean_name(F.col("locality"))
    )


def upper_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each address to uppercase."""
    raw_df = read_table(spark, data_dir, "raw_addresses")
    return raw_df.select(
        "company_id", text.upper_text(F.col("address")).alias("address")
    )


def to_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw spend string with its parsed amount."""
    spend_df = read_table(spark, data_dir, "raw_addresses").select(
        "company_id", "total_spend"
    )
    return spend_df.withColumn("amount", amounts.to_amount(F.col("total_spend")))


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from the title and location of each search."""
    stripped_cols = (
        text.strip_text(F.col(name)).alias(name) for name in ("title", "location")
    )
    return read_table(spark, data_dir, "searches").select("search_id", *stripped_cols)


def digits_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct offer count string in the stored pages with its parsed integer value."""
    count_text_df = _select_distinct_from_pages(
        spark, data_dir, Selection(extract.OFFER_COUNT_SELECTOR, {"wording": Field()})
    )
    return count_text_df.withColumn("offers", text.digits_to_int(F.col("wording")))


def urn_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct URN in the stored pages with its extracted job ID."""
    id_field = extract.CARD_FIELDS["id"]
    urns_df = _select_distinct_from_pages(
        spark,
        data_dir,
        Selection(id_field.selector, {"urn": Field(attribute=id_field.attribute)}),
    )
    return urns_df.withColumn("id", text.urn_id(F.col("urn")))


def first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first four list items from each raw web page."""
    return extract.limit_items_per_page(
        extract.extract_list_items(
            read_table(spark, data_dir, "pages").select("page_id", "html")
        ),
        4,
    )


def recency_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's recency option with its URL code."""
    options_df = read_table(spark, data_dir, "searches").select(
        "search_id", "time_posted"
    )
    return options_df.withColumn("code", urls.recency_code(F.col("time_posted")))


def work_mode_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's work mode with its codes for both URL formats."""
    mode = F.col("remote_mode")
    return read_table(spark, data_dir, "searches").select(
        "search_id",
        mode,
        urls.work_mode_code(mode).alias("code"),
        urls.work_mode_code(mode, urls.SIMPLE_WORK_MODE_CODES).alias("simple_code"),
    )


def query_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a form-encoded query string from each search's raw title, location and distance."""
    params = [
        ("keywords", F.col("title")),
        ("location", F.col("location")),
        ("distance", F.col("distance")),
    ]
    return read_table(spark, data_dir, "searches").select(
        "search_id", urls.build_query_string(params).alias("query")
    )


def search_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid searches per first-page URL."""
    valid_df = valid_searches(read_table(spark, data_dir, "searches"))
    return valid_df.groupBy(urls.search_url(JOB_SITE.search).alias("url")).agg(
        F.count("*").alias("searches")
    )


def paged_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pagination URL for each requested offset from the stored search's fields."""
    requests_df = filters.drop_nulls(
        read_table(spark, data_dir, "url_requests"), "start_offset"
    )
    pages_df = requests_df.select("search_id", "start_offset").distinct()
    joined_df = salted_join(
        pages_df, valid_searches(read_table(spark, data_dir, "searches")), "search_id"
    )
    return joined_df.select(
        *pages_df.columns,
        urls.paged_url(JOB_SITE.paged, F.col("start_offset")).alias("url")
    )


def simple_search_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a minimally escaped URL from the cleaned fields of each valid search."""
    valid_df = valid_searches(read_table(spark, data_dir, "searches"))
    return valid_df.select(
        "search_id", urls.build_simple_search_url(JOB_SITE.search).alias("url")
    )


def detail_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL for each job that has a stored detail page."""
    jobs_df = read_table(spark, data_dir, "detail_pages").select("job_id").distinct()
    return jobs_df.withColumn("url", urls.detail_url(JOB_SITE.detail, F.col("job_id")))


def pending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest rows whose files have not landed yet."""
    manifest_df = read_table(spark, data_dir, "file_manifest")
    landed_df = read_table(spark, data_dir, "landed_files")
    return fetching.get_pending_urls(manifest_df, landed_df, "file_name")


def collect_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the job cards from every advertised result page, deduplicating pages shared by multiple searches."""
    return inputs.create_recorded_crawl(spark, data_dir).cards()


def fetch_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the detail page of every manually labelled job into a new response store."""
    jobs_df = read_table(spark, data_dir, "job_labels")
    store = fetching.open_response_store(spark, new_folder_path(spark, "details"))
    return details.fetch_details(
        jobs_df, JOB_SITE.detail, inputs.load_recorded_site(spark, data_dir), store
    )


def _select_distinct_from_pages(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    extracted_df = select_markup(
        inputs.search_pages(spark, data_dir).select("page_id", "html"),
        "html",
        found=selection,
    )
    return extracted_df.select(F.inline("found")).distinct()
